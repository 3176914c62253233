from adloom.cli import main

raise SystemExit(main())
