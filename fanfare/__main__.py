"""CLI entry point: `python -m fanfare --help`."""

from fanfare.cli import main

if __name__ == "__main__":
    main()
