"""Generic DataFrame transformations with no merchant- or tag-specific logic."""
