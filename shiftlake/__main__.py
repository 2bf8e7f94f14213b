import sys

from shiftlake.cli import main

sys.exit(main())
