#!/usr/bin/env python3
"""Read lines on standard input; write 'word<TAB>1' for each white-space separated word."""

import sys


def main():
    for line in sys.stdin:
        for word in line.strip().split():
            sys.stdout.write(f"{word}\t1\n")


if __name__ == "__main__":
    main()
