"""The warehouse pipeline: extract, load, advance the watermarks, publish."""
