"""``python -m lakerecon <job> --input-dir <folder> ...``"""

from lakerecon.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
