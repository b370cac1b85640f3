"""CLI entry point for `python -m spinlog` and `spark-submit`."""

import sys

from spinlog.cli import main

if __name__ == "__main__":
    sys.exit(main())
