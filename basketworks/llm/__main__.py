from basketworks.llm.cli import main

main()
