"""Preparation of training text: quality rules, sharding, license scans,
near-duplicate and repeated-passage removal, benchmark decontamination, token
counts, packing, token files and chat formatting.

Every module holds one operator with a general interface over DataFrames;
`jobs` applies them to the tables of a folder.
"""
