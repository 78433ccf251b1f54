"""End-to-end plans composed from operators and model fits."""
