"""Jobs: named plans that read the input folder and return a result DataFrame."""
