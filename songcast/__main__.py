"""`python -m songcast`: run one job; see `songcast.cli`."""

import sys

from songcast.cli import main

sys.exit(main())
