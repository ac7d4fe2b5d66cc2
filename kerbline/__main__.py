"""Entry point for ``python -m kerbline``."""

import sys

from kerbline.cli import main

if __name__ == "__main__":
    sys.exit(main())
