"""`python -m cardwatch`: see `cardwatch.cli`."""

import sys

from cardwatch.cli import main

sys.exit(main())
