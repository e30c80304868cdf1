import sys

from shelfward.cli import main

sys.exit(main())
