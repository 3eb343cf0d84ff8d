'[\pL\pN_]{2,}'
