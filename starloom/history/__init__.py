"""Change feeds and record history that the overwriting loads do not retain."""
