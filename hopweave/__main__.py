"""Entry point for ``python -m hopweave``."""

import sys

from hopweave.cli import main

sys.exit(main())
