"""Run as ``python -m claimpost``, or pass this file to spark-submit."""

import sys

from claimpost.cli import main

if __name__ == "__main__":
    sys.exit(main())
