"""CLI entry point for `python -m tidewell` and `spark-submit tidewell/__main__.py`."""

import sys

from tidewell.cli import main

if __name__ == "__main__":
    sys.exit(main())
