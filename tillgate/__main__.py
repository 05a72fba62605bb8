import sys

from tillgate.cli import main

sys.exit(main())
