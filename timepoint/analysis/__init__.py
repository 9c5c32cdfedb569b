"""Transit analyses implemented as DataFrame transformations.

IDs are compared as exact strings and are unique only in ``routes``, ``trips`` and ``stops``; any other value may be
null, duplicated or an orphaned foreign key. Large tables are reduced before they are joined. A ``scope`` argument
lists the columns that namespace the IDs, such as ``feed_name``, so that multiple networks can be analysed
independently in a single pass.
"""
