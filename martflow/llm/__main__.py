"""Run one corpus job by name: ``python -m martflow.llm <job> <data_dir> [--save ...]``."""

import sys

from martflow.__main__ import main

if __name__ == "__main__":
    sys.exit(main(packages=["llm"]))
