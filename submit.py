"""Entry point for ``spark-submit``, which cannot run a module. Takes the same arguments as ``python -m logweir``."""

import sys

from logweir.cli import main

if __name__ == "__main__":
    sys.exit(main())
