import sys

from seriesmill.cli import main

sys.exit(main())
