"""Run a job: ``python -m panelkit JOB ...``."""

import sys

from panelkit.cli import main

sys.exit(main())
