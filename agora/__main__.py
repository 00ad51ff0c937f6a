"""``python -m agora``: run one job (see :mod:`agora.cli`)."""

import sys

from agora.cli import main

sys.exit(main())
