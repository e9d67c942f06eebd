"""Analytics reports for the web shop.

Functions take raw collections and, unless documented otherwise, use the latest version of each
document with its IDs normalized to lowercase.
"""
