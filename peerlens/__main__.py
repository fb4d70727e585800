"""CLI entry point: `python -m peerlens --help`."""

import sys

from peerlens.cli import main

sys.exit(main())
