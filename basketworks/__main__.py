from basketworks.cli import main

main()
