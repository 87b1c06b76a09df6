"""``python -m basketlake``: one load run, as a scheduler starts it."""

import sys

from basketlake.command import main

sys.exit(main())
