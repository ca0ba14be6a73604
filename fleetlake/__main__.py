import sys

from fleetlake.cli import main

sys.exit(main())
