import sys

from grantlens.cli import main

sys.exit(main())
