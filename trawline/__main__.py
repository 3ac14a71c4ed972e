"""CLI entry point for `python -m trawline` and `spark-submit`."""

from trawline.cli import main

if __name__ == "__main__":
    main()
