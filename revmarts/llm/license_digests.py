"""Digests of long licence texts in their usual editions, made with ``licenses.text_digest``."""

DIGESTS = (
    ("Apache-2.0", "6143bef1d1029e4b1164eb0883da072914e5829c61c7fe5315220d8aab1a5ee6"),
    ("Apache-2.0", "8afe520ec0c3ae7e7b48cd5695fd3acc8f7ca105ac9b9a8411fc95fa2d8da1f1"),
    ("Apache-2.0", "8b937752652a6f9f1d64d32456228a4ed0f6d3a7a4792a143f0f410369aab734"),
    ("Apache-2.0", "8fc89300d6144d798e99174525314a7abbea202e511feb0823b819c3612a6376"),
    ("Apache-2.0", "acad33ca1d6dbb98948b83371a27b52f2b7f061d1f29f08a4f28c073b0caad11"),
    ("Apache-2.0", "b09e48379efb3bf53c5c950d904ebea346e7e8f0320a4d6db6406eebdc0fe1e9"),
    ("Apache-2.0", "d9a2746e79fdadfed6926b9b8c0d048709c91e2f61b26bf21b1d4a1bbc932179"),
    ("Artistic-1.0-Perl", "0b2d9a8f02e70510bb78040ef79d0182a1ce0aeaffaab13a274e46e7ec26faa2"),
    ("BSL-1.0", "3e92e670923680267ede2c7222e5cd6f7c2e495d94278af51c90425717d26551"),
    ("BlueOak-1.0.0", "f945d6466059dc8a92a6243d4d44c8ad587378f21ea3def8eaa994251ed28bb5"),
    ("CC-BY-SA-4.0", "28ec47dbe30aa0a0adb0ec5512914c7120d37fb2205400db3a61437f977d1009"),
    ("CC0-1.0", "a1c5451395262a9c57097cf8ed1be6259bce24f74691c20b350916c920658336"),
    ("GFDL-1.2", "fd6fe101434e5ae6501b2a5766fb34b83ce202f8cd3794ec392be76146d852bb"),
    ("GFDL-1.3", "ccf100e7fa26e4d00e11b487d326ec7e7f03bf4e2b67e2bd210d1cb1022dc75f"),
    ("GPL-1.0", "652eeefe4542a613bbc824b2d3125883eeb0dba3f1a7500aaf53e3f42c7a7609"),
    ("GPL-2.0", "55066976123bdcc22631551cf4ca5ad0db9b887468d29b24bc34c050a3ef6423"),
    ("GPL-2.0", "96d1176dcae7d4b8c318cfb748156476e64450308ad9739d4cabffd773a48484"),
    ("GPL-2.0", "97542607309a09b38f8d1a09976d6a8bb65b6ea437c29d4a5d37fcd8569c66bd"),
    ("GPL-2.0", "a1497fba98a3a66af82f6440474d11ebf1e59e6ace4b418d20d296296b4e1b0a"),
    ("GPL-2.0", "a74f1eeb28b124d61f4b41d1dfdae0bbf57f0626948953dde2fcf7105aed65f5"),
    ("GPL-3.0", "38dc52790b8ceadc2ffcb15ee277e29f017c28602047c35fe5d68f6ce8644d2e"),
    ("GPL-3.0", "db96e9dc01e074b107da7226c8c3fa6aa79cc73bb4fbd7b6cc335d91050ac64a"),
    ("LGPL-2.0", "29707cf9e35d2c823e79cc5767a98cd6b33ca3b39982078cfb16747790f527f6"),
    ("LGPL-2.0", "cae44073898d10cf65d69514e091d4a73e1f934616ba1878b9d1edb0c3852d57"),
    ("LGPL-2.1", "00edb8e0f39bfcfbed8518fed26be8d954f17e5a8eb49fa06f57d16842754fe4"),
    ("LGPL-2.1", "9399a25c7bf3d1056abba0b7bd3666aa103743270f45e1eff943cf42f74c2e3f"),
    ("LGPL-3.0", "9da940a5cdd0ef8c6da67bf24cbe851115f32bfcb87aa56b7dec93a85f943e6d"),
    ("MPL-1.1", "94ff42a0ae3e7e9c907d3cfdddf16d991c10dc22cc8214498902fd03bdc34847"),
    ("MPL-2.0", "38012e6a06af79770946c2e6f2ab20888eaeaa97943326ae9bf6a7a7bacc9a61"),
    ("OFL-1.1", "4d32e3b40a6c30e8a74ca0d941a73137749e2d396d5705ede7f8005895653054"),
    ("OFL-1.1", "b9b403f45aa19c80648bfc7164caf8bf0b38727d7ea31d8bbc8ec850a8646237"),
    ("Unicode-3.0", "59a851f96dd16396a0762c5246bc8e0f6831c7a0bf75ed7322bba39d60fd514d"),
    ("Unlicense", "bb28cc84551e602fa595813d0910e669c92cf2465e9b1bdc916144ab8bc37666"),
    ("WTFPL", "c95ebad841c84620c93489be37324ec2d11741ea441d9bdc4f772332ef6997d7"),
    ("Zlib", "3771e1d11c2aabc81c11f97965c9a967c86350171fd4faa6b444c771eb821e56"),
    ("Zlib", "4b10349609035ef9f81921ed02147e8589fc2deeba3fe691baa68eea03c86563"),
)
