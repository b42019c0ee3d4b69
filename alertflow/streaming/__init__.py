"""alertflow package."""
