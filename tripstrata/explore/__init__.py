"""Raw data exploration, with a separate view for each transformation step from raw rows to trips."""
