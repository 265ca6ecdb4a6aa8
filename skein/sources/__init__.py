"""Reading raw inputs: line-numbered text files, CSV lines with declared schemas, chat topic records."""
