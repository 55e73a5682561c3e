#!/usr/bin/env python3
"""Read 'key<TAB>value' lines sorted by key; write 'key<TAB>sum' once per run of equal keys."""

import sys


def main():
    current, total = None, 0
    for line in sys.stdin:
        key, _, value = line.rstrip("\n").partition("\t")
        if current is not None and key != current:
            sys.stdout.write(f"{current}\t{total}\n")
            total = 0
        current = key
        total += int(value)
    if current is not None:
        sys.stdout.write(f"{current}\t{total}\n")


if __name__ == "__main__":
    main()
