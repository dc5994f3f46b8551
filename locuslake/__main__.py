"""Entry point for `python -m locuslake` and `spark-submit locuslake/__main__.py`."""

import sys

from locuslake.cli import main

if __name__ == "__main__":
    sys.exit(main())
