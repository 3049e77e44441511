"""Job entry points that read and write files. Run them with `python -m tabml`."""
