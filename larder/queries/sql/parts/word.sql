'[^\t-\r ]+'
