"""Entry point for `python -m tillhouse` and for spark-submit."""

import sys

from tillhouse.cli import main

sys.exit(main())
