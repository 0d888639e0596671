"""Writers: files of every format, format copies and the offline message log."""
