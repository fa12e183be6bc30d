import sys

from pricelake.cli import main

sys.exit(main())
