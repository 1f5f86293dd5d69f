"""Reading feeds and publishing views and tables."""
