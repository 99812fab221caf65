"""``python -m quillstat ANALYSIS --data DIR [--out PATH]``: run one analysis."""

import sys

from quillstat.cli import main

sys.exit(main())
