import sys

from runsheet.cli import main

sys.exit(main())
