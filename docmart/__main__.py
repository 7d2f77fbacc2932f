import sys

from docmart.cli import main

sys.exit(main())
