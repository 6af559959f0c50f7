"""Readers that turn raw hub input into DataFrames."""
