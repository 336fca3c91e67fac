"""``python -m landfall <job> --root ... --out ...``: see :mod:`landfall.cli`."""

import sys

from landfall.cli import main

sys.exit(main())
