"""Screen the name columns of large record tables against a banned-term list.

The term list is expanded into disguised spellings (dropped vowels, swapped
letters, masking symbols, look-alike characters and leet speak) with DataFrame
jobs, and records are screened against four ordered rules, giving a verdict per
record, an explanation per flagged record and a count per rule.
"""

__version__ = "0.1.0"
