"""Entry point for `python -m tabml JOB ...` and `spark-submit`."""

from tabml.cli import main

if __name__ == "__main__":
    main()
