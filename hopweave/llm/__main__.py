"""Entry point for ``python -m hopweave.llm``."""

import sys

from hopweave.cli import main
from hopweave.llm.cli import build_parser

sys.exit(main(parser=build_parser()))
