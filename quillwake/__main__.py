"""Entry point for `python -m quillwake` and `spark-submit`."""

import sys

from quillwake.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
