"""Entry point for ``python -m molharbor`` and for ``spark-submit``."""

import sys

from molharbor.cli import main

sys.exit(main())
