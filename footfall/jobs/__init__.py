"""Jobs that read from input paths and write to output paths. Each also returns its result."""
