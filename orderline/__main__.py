"""CLI entry point: run `python -m orderline`, or pass this file to `spark-submit`."""

import sys

from orderline.cli import main

if __name__ == "__main__":
    sys.exit(main())
