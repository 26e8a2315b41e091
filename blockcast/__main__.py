import sys

from blockcast.cli import main

sys.exit(main())
