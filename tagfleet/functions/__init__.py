"""Column expressions shared by the readers, decoders and reports."""
