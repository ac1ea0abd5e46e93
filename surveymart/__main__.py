import sys

from surveymart.cli import main

sys.exit(main())
