"""End-to-end jobs over a folder of tables, and the two pipeline presets."""
