"""Rating prediction and recommendation."""
