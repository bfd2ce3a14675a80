SELECT '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$'
