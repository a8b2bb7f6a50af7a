"""``python -m wattline``: see ``wattline.cli``."""

import sys

from wattline.cli import main

sys.exit(main())
