"""CLI entry point, also usable with spark-submit."""

import sys

from phrasewatch.cli import main

sys.exit(main())
