"""Operators that turn raw web text into training data: filtering, de-duplication, packing, output."""
