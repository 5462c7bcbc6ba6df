"""CLI entry point for `python -m registrum`."""

import sys

from registrum.cli import main

if __name__ == "__main__":
    sys.exit(main())
