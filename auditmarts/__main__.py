import sys

from auditmarts.cli import main

sys.exit(main())
