"""End-to-end plans: what is pending, how it is stored, loaded and reported."""
